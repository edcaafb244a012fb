-- The sales channels in tie-break order.
SELECT place, channel, lower(replace(channel, ' ', '_')) AS price_column
FROM (
    VALUES (1, 'Amazon MRP'), (2, 'Amazon FBA MRP'), (3, 'Myntra MRP'), (4, 'Ajio MRP'),
        (5, 'Flipkart MRP'), (6, 'Snapdeal MRP'), (7, 'Paytm MRP'), (8, 'Limeroad MRP')
) AS listed (place, channel)
