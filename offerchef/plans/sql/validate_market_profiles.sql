-- validate market profiles: reference result over the input tables.
SELECT mp.opco,
       (SELECT count(*) FROM food_departments f WHERE f.opco = mp.opco) AS n_food_departments,
       contains(mp.user_template, '{items}') AND contains(mp.user_template, '{n_extra}') AS template_ok,
       (SELECT count(*) FROM offer_allocations o WHERE o.opco = mp.opco AND
          CASE mp.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END IS NOT NULL) AS customer_rows,
       (SELECT count(*) FROM offer_allocations o WHERE o.opco = mp.opco AND
          CASE mp.opco WHEN 'RS' THEN o.customer_public_hash WHEN 'GR' THEN o.loyalty_card_hash END IS NOT NULL) AS foreign_rows
FROM market_profiles mp
