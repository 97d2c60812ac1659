-- Events of each action per month, ad channel and device, and purchases per product click.
SELECT year, month, split_part(visit_origin, '?', 1) AS channel, device_type,
       COUNT(*) FILTER (action = 'click_product') AS clicks,
       COUNT(*) FILTER (action = 'wishlist') AS wishlists,
       COUNT(*) FILTER (action = 'save_for_later') AS saves,
       COUNT(*) FILTER (action = 'add_to_cart') AS cart_adds,
       COUNT(*) FILTER (action = 'purchase') AS purchases,
       CAST(COALESCE(SUM(quantity) FILTER (action = 'purchase'), 0) AS BIGINT) AS purchased_quantity,
       CAST(purchases AS DOUBLE) / NULLIF(clicks, 0) AS purchases_per_click
FROM raw_events
GROUP BY year, month, channel, device_type
