-- Net volume, positive seller total and count, and negative adjustments per market.
SELECT month, state, product, sum(volume_l) AS net_volume, sum(volume_l) FILTER (WHERE volume_l > 0) AS positive_volume,
       count(*) FILTER (WHERE volume_l > 0) AS positive_sellers, sum(negative_rows) AS negative_rows
FROM seller_volume_oracle GROUP BY month, state, product
