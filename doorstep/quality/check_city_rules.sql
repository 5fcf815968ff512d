-- Orders per pair of store city and customer city.
SELECT
    city AS store_city,
    address_city,
    count(*) AS order_count,
    count(DISTINCT store_id) AS store_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS order_share,
    coalesce(city = address_city, false) AS cities_agree
FROM ${valued_orders} LEFT JOIN ${store_cities} USING (store_id)
GROUP BY city, address_city
