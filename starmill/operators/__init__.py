"""Generic DataFrame operators, parameterized by column name and independent of the CRM and ERP schemas."""
