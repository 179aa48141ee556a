-- Each landed record with its frame in hex and the reason, if any, why the server ignores it.
SELECT *,
       CASE WHEN regexp_full_match(frm_payload, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN hex(from_base64(frm_payload)) END AS payload_hex,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(device_id, '') = '' THEN 'no_device'
            WHEN coalesce(frm_payload, '') = '' THEN 'no_payload'
            WHEN payload_hex IS NULL THEN 'bad_base64'
            WHEN payload_hex[:2] NOT IN ('01', '02', '03', '04') THEN 'unknown_type' END AS reason
FROM envelopes
