"""Reports on sales trends, product performance and customer behaviour."""
