WITH centred AS (
    SELECT *, median(used::DECIMAL(30, 4)) OVER of_client AS middle, used - middle AS off_by
    FROM client_months
    WINDOW of_client AS (PARTITION BY client)
    QUALIFY count(*) OVER of_client >= 6
)
SELECT client, strftime(month, '%Y%m') AS month_key, used::DOUBLE AS hours,
    middle::DOUBLE AS median_hours, usual::DOUBLE AS spread, off_by::DOUBLE / usual AS score
FROM (SELECT *, median(abs(off_by)) OVER (PARTITION BY client) AS usual FROM centred)
WHERE usual > 0 AND abs(off_by) > 5 * usual
