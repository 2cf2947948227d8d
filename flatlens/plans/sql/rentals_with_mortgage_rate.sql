SELECT
    id, date_posted, monthly_rent_rub,
    'Secondary Market' AS market_type,
    coalesce(rates.mortgage_rate_at_listing, (SELECT median(mortgage_rate_at_listing) FROM sales_clean))
        AS mortgage_rate_at_listing,
    rates.mortgage_rate_at_listing IS NULL AS used_overall_rate
FROM rentals_clean LEFT JOIN mortgage_rates_by_month AS rates USING (listing_year, listing_month)
