-- The validated hourly table H, from the landed tables, as DuckDB common
-- table expressions; the last one, h, is the table. Used as an independent
-- statement of the hourly ETL in tests.
price_docs AS (
    SELECT DISTINCT zone, delivery_date, fetched_at, body FROM price_payloads
),
raw_prices AS (
    SELECT zone, r.readingDate AS reading_date, r.price AS price
    FROM (
        SELECT zone,
               unnest(from_json(body, '{"Prices":[{"readingDate":"VARCHAR","price":"DOUBLE"}]}').Prices) AS r
        FROM price_docs
        WHERE body IS NOT NULL AND json_valid(body)
    )
),
prices AS (
    SELECT zone,
           try_cast(reading_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp_utc,
           price AS electricity_price
    FROM raw_prices
    WHERE reading_date IS NOT NULL OR price IS NOT NULL
),
weather_docs AS (
    SELECT DISTINCT zone, fetched_at, body FROM weather_payloads
),
weather_parsed AS (
    SELECT zone, fetched_at,
           CASE WHEN json_valid(body) THEN
               from_json(body, '{"hourly":{"time":["VARCHAR"],"wind_speed_10m":["DOUBLE"],"shortwave_radiation":["DOUBLE"]}}').hourly
           END AS hr
    FROM weather_docs
),
weather_ok AS (
    SELECT * FROM weather_parsed
    WHERE hr.time IS NOT NULL AND hr.wind_speed_10m IS NOT NULL AND hr.shortwave_radiation IS NOT NULL
      AND len(hr.time) = len(hr.wind_speed_10m) AND len(hr.time) = len(hr.shortwave_radiation)
),
weather AS (
    SELECT zone,
           try_cast(unnest(hr.time) AS TIMESTAMP) AS timestamp_utc,
           unnest(hr.wind_speed_10m) AS wind_speed,
           unnest(hr.shortwave_radiation) AS solar_radiation
    FROM weather_ok
),
generation_ranked AS (
    SELECT zone, timestamp, production_type, mw,
           row_number() OVER (PARTITION BY zone, timestamp, production_type ORDER BY published_at DESC) AS rn
    FROM generation_readings
    WHERE metric IS NULL OR metric = 'Actual Aggregated'
),
generation AS (
    SELECT zone, timestamp AT TIME ZONE 'UTC' AS timestamp_utc, production_type, mw
    FROM generation_ranked WHERE rn = 1
),
generation_per_type AS (
    SELECT zone, date_trunc('hour', timestamp_utc) AS timestamp_utc, production_type, avg(mw) AS type_mw
    FROM generation GROUP BY ALL
),
generation_mix AS (
    SELECT zone, timestamp_utc,
           coalesce(sum(type_mw), 0) AS total_generation,
           coalesce(sum(CASE WHEN production_type LIKE '%Solar%' OR production_type LIKE '%Wind%'
                              OR production_type LIKE '%Hydro%' OR production_type LIKE '%Biomass%'
                             THEN type_mw END), 0) AS renewable_generation
    FROM generation_per_type GROUP BY ALL
),
carbon_docs AS (
    SELECT DISTINCT zone, request_start, fetched_at, body FROM carbon_payloads
),
carbon_parsed AS (
    SELECT zone, request_start, fetched_at,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' THEN
               from_json(body, '[{"footprint_type":"VARCHAR","scope":"VARCHAR","zone":"VARCHAR","unit":"VARCHAR","coverage":"VARCHAR","series":[{"valid":"BOOLEAN","zone_status":"VARCHAR","values":[["VARCHAR"]]}]}]')
           END AS fps
    FROM carbon_docs
),
carbon_matched AS (
    SELECT zone, request_start, fetched_at, fps,
           list_filter(fps, lambda f: f.footprint_type = 'carbon' AND f.scope = 'life-cycle'
                       AND f.zone = carbon_parsed.zone AND f.unit = 'gCO2/kWh' AND f.coverage = 'global') AS matched
    FROM carbon_parsed
),
carbon_kept AS (
    SELECT zone, request_start, fetched_at,
           CASE WHEN fps IS NULL THEN NULL ELSE len(matched) END AS matching_footprints,
           CASE WHEN len(matched) = 1 THEN
               list_filter(matched[1].series, lambda s: s.valid = true AND s.zone_status = 'complete')
           END AS series
    FROM carbon_matched
),
carbon_series AS (
    SELECT zone, request_start, fetched_at, matching_footprints, series,
           flatten(list_transform(series, lambda s: s."values")) AS vals
    FROM carbon_kept
),
carbon_checked AS (
    SELECT *,
           CASE
               WHEN matching_footprints IS NULL THEN 'unparsable'
               WHEN matching_footprints = 0 THEN 'no_match'
               WHEN matching_footprints >= 2 THEN 'ambiguous'
               WHEN coalesce(len(series), 0) = 0 THEN 'no_complete_series'
               WHEN coalesce(len(vals), 0) = 0 THEN 'empty'
               WHEN len(list_filter(vals, lambda v: v[2] IS NULL OR NOT (
                        regexp_full_match(v[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR v[2] = 'NaN'))) > 0
                   THEN 'bad_value'
               WHEN len(list_filter(vals, lambda v: regexp_full_match(v[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                        AND CAST(v[2] AS DOUBLE) < 0)) > 0
                   THEN 'negative_value'
           END AS reason
    FROM carbon_series
),
carbon_series_rows AS (
    SELECT zone, fetched_at, s.i AS series_pos, s.v AS one_series
    FROM (
        SELECT zone, fetched_at,
               unnest(list_transform(series, lambda x, i: {'i': i, 'v': x})) AS s
        FROM carbon_checked WHERE reason IS NULL
    )
),
carbon_values AS (
    SELECT zone, fetched_at, series_pos, p.i AS value_pos,
           CAST(p.v[1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp_utc,
           CASE WHEN p.v[2] = 'NaN' THEN NULL ELSE CAST(p.v[2] AS DOUBLE) END AS value
    FROM (
        SELECT zone, fetched_at, series_pos,
               unnest(list_transform(one_series."values", lambda x, i: {'i': i, 'v': x})) AS p
        FROM carbon_series_rows
    )
),
carbon_last AS (
    SELECT zone, timestamp_utc, value,
           row_number() OVER (PARTITION BY zone, timestamp_utc
                              ORDER BY fetched_at DESC, series_pos DESC, value_pos DESC) AS rn
    FROM carbon_values WHERE timestamp_utc IS NOT NULL
),
carbon AS (
    SELECT zone, timestamp_utc, value AS carbon_intensity_gco2_kwh FROM carbon_last WHERE rn = 1
),
carbon_hourly AS (
    SELECT zone, date_trunc('hour', timestamp_utc) AS timestamp_utc,
           avg(carbon_intensity_gco2_kwh) AS carbon_intensity_gco2_kwh
    FROM carbon GROUP BY ALL
    HAVING count(carbon_intensity_gco2_kwh) = 4
),
candidates AS (
    SELECT p.zone, p.timestamp_utc, p.electricity_price,
           CASE WHEN g.total_generation <> 0 THEN g.renewable_generation / g.total_generation END AS renewable_share,
           g.renewable_generation, g.total_generation, c.carbon_intensity_gco2_kwh,
           w.wind_speed, w.solar_radiation
    FROM prices p
    JOIN generation_mix g ON g.zone = p.zone AND g.timestamp_utc = p.timestamp_utc
    JOIN weather w ON w.zone = p.zone AND w.timestamp_utc = p.timestamp_utc
    JOIN carbon_hourly c ON c.zone = p.zone AND c.timestamp_utc = p.timestamp_utc
),
complete_candidates AS (
    SELECT *, count(*) OVER (PARTITION BY zone, timestamp_utc) AS key_rows
    FROM candidates
    WHERE timestamp_utc IS NOT NULL AND electricity_price IS NOT NULL AND renewable_share IS NOT NULL
      AND renewable_generation IS NOT NULL AND total_generation IS NOT NULL
      AND carbon_intensity_gco2_kwh IS NOT NULL AND wind_speed IS NOT NULL AND solar_radiation IS NOT NULL
),
h AS (
    SELECT zone, timestamp_utc, electricity_price, renewable_share, renewable_generation,
           total_generation, carbon_intensity_gco2_kwh, wind_speed, solar_radiation
    FROM complete_candidates
    WHERE key_rows = 1 AND renewable_share BETWEEN 0 AND 1 AND carbon_intensity_gco2_kwh >= 0
      AND renewable_generation >= 0 AND total_generation > 0
)
