-- uses: points
SELECT
    family || '{' || concat_ws(',',
        'component="' || replace(regexp_replace(component, '([\\"])', '\\\1', 'g'), chr(10),
            '\n') || '"',
        'host="' || replace(regexp_replace(host, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'farm="' || replace(regexp_replace(farm, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'interval="' || replace(regexp_replace(interval_label, '([\\"])', '\\\1', 'g'), chr(10),
            '\n') || '"',
        'info="' || replace(regexp_replace(info, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'port="' || replace(regexp_replace(port, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'metric="' || replace(regexp_replace(metric, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"'
    ) || '}' AS series_text,
    floor(epoch_us(event_ts) / 1000)::BIGINT AS epoch_ms, reading
FROM points
