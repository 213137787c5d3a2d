SELECT column_name, unnest(codes) AS code, label
FROM (VALUES
    ('cst_marital_status', ['M'], 'Married'),
    ('cst_marital_status', ['S'], 'Single'),
    ('cst_gndr', ['M'], 'Male'),
    ('cst_gndr', ['F'], 'Female'),
    ('gen', ['M', 'MALE'], 'Male'),
    ('gen', ['F', 'FEMALE'], 'Female'),
    ('prd_line', ['M'], 'Mountain'),
    ('prd_line', ['T'], 'Touring'),
    ('prd_line', ['R'], 'Roads'),
    ('prd_line', ['S'], 'Other Sales'),
    ('cntry', ['US', 'USA', 'UNITED STATES', 'UNITED STATES OF AMERICA'], 'United States'),
    ('cntry', ['DE'], 'Germany')
) AS spellings (column_name, codes, label)
