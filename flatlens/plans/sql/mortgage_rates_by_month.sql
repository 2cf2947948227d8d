SELECT listing_year, listing_month, median(mortgage_rate_at_listing) AS mortgage_rate_at_listing
FROM sales_clean
WHERE mortgage_rate_at_listing IS NOT NULL
GROUP BY listing_year, listing_month
