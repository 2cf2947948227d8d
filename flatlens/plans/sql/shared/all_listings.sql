-- Clean sales and rentals together; each has a null in the other's price column.
SELECT * FROM sales_clean UNION ALL BY NAME SELECT * FROM rentals_clean
