-- Each landed record once, with its envelope as doc if that is one JSON object, and the fields in it.
-- DuckDB would also accept NaN, Infinity and trailing commas, so those are looked for outside the strings.
WITH opened AS (
    SELECT *, CASE WHEN json_valid(envelope) AND regexp_matches(envelope, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(envelope, '"([^"\\]|\\.)*"', '0', 'g'),
                                           '(?i)nan|inf|,\s*[]}]')
                   THEN envelope END AS doc
    FROM (SELECT DISTINCT * FROM uplink_records)
), parts AS (
    SELECT *, doc -> '$.uplink_message.rx_metadata[0]' AS reception,
           doc -> '$.uplink_message.settings.data_rate.lora' AS lora
    FROM opened
)
SELECT seq, network_id, ts, envelope, doc,
       doc ->> '$.end_device_ids.device_id' AS device_id,
       doc ->> '$.uplink_message.frm_payload' AS frm_payload,
       CASE WHEN json_type(reception, '$.rssi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(reception ->> '$.rssi' AS DOUBLE) END AS rssi,
       CASE WHEN json_type(reception, '$.snr') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(reception ->> '$.snr' AS DOUBLE) END AS snr,
       CASE WHEN json_type(lora) <> 'NULL' THEN concat('SF', lora ->> '$.spreading_factor') END AS spreading_factor
FROM parts
