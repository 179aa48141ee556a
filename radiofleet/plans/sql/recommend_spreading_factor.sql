WITH devices AS (
    SELECT network_id, device_id, arg_max(spreading_factor, turn) AS spreading_factor,
           list_sort(list(snr) FILTER (isfinite(snr) AND snr <> 0)) AS snrs, coalesce(len(snrs), 0) AS readings,
           snrs[(readings + 9) // 10] AS snr_p10,
           CASE WHEN readings >= 30 THEN 'SF' || CAST(least(12, greatest(7, 7 + ceil((2.5 - snr_p10) / 2.5))) AS INT) END
               AS recommended_sf,
           CASE WHEN readings >= 30 THEN snr_p10 >= -10 END AS margin_met
    FROM valid_frames
    GROUP BY network_id, device_id
), keepalives(label, airtime_us) AS (
    VALUES ('SF7', 46336), ('SF8', 82432), ('SF9', 164864), ('SF10', 288768), ('SF11', 659456), ('SF12', 1155072)
)
SELECT devices.* EXCLUDE (snrs), recommended.airtime_us / used.airtime_us AS airtime_ratio
FROM devices
LEFT JOIN keepalives AS recommended ON recommended.label = recommended_sf
LEFT JOIN keepalives AS used ON used.label = spreading_factor
