-- x is in half cents, so the median is whole. Channels fall from FF at the median toward AA or 00.
WITH sheet AS (
    SELECT amount, (amount * 200)::BIGINT AS x
    FROM shop_payments JOIN shop_orders USING (order_id)
    WHERE amount IS NOT NULL
), anchors AS (
    SELECT *, min(x) OVER () AS lo, median(x) OVER ()::BIGINT AS mid, max(x) OVER () AS hi FROM sheet
), placed AS (
    SELECT *, abs(x - mid) AS gap, greatest(if(x < mid, mid - lo, hi - mid), 1) AS span,
           (511 * span - 170 * gap) // (2 * span) AS toward_aa, (511 * span - 510 * gap) // (2 * span) AS toward_00
    FROM anchors
)
SELECT amount, if(x < mid, 0.5 * ((x - lo) / span), 0.5 + 0.5 * (gap / span)) AS scale,
       printf('%02X%02X00', if(x < mid, toward_aa, toward_00), if(x < mid, toward_00, toward_aa)) AS color
FROM placed
