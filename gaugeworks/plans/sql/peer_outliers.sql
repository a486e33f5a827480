-- uses: points
WITH latest AS (
    SELECT host, component, metric, farm, reading FROM points WHERE family = 'memory'
    QUALIFY row_number() OVER (PARTITION BY host, component, metric ORDER BY event_ts DESC,
        sample_id DESC) = 1
), centred AS (
    SELECT *, count(*) OVER farm_metric AS peers, median(reading) OVER farm_metric AS peer_median
    FROM latest WINDOW farm_metric AS (PARTITION BY farm, metric)
)
SELECT *, median(abs(reading - peer_median)) OVER (PARTITION BY farm, metric) AS peer_mad,
    peers >= 5 AND peer_mad > 0 AND abs(reading - peer_median) > 5 * peer_mad AS is_outlier
FROM centred
