WITH RECURSIVE queued AS (
    SELECT network_id, target_device_id, interval_s, interval_s * 1000000::BIGINT AS period, epoch_us(queued_at) AS us,
           us - (us % period + period) % period + period AS next_poll,
           row_number() OVER (PARTITION BY network_id, target_device_id, interval_s ORDER BY queued_at, command_id) AS turn
    FROM (SELECT DISTINCT * FROM queued_commands WHERE target_device_id IS NOT NULL),
         (VALUES (60), (120), (180)) AS intervals(interval_s)
), released AS (
    SELECT *, next_poll AS released_us FROM queued WHERE turn = 1
    UNION ALL
    SELECT queued.*, greatest(queued.next_poll, released_us + queued.period)
    FROM queued JOIN released USING (network_id, target_device_id, interval_s)
    WHERE queued.turn = released.turn + 1
), waits AS (
    SELECT network_id, target_device_id, interval_s, (own.released_us - own.us) / 1e6 AS wait_s, own.turn,
           count(*) AS depth
    FROM released AS own JOIN released AS ahead USING (network_id, target_device_id, interval_s)
    WHERE ahead.turn <= own.turn AND ahead.released_us > own.us
    GROUP BY ALL
), radios AS (
    SELECT network_id, device_id AS target_device_id, tx_ma, tx_s
    FROM fleet_devices JOIN power_profiles USING (spreading_factor)
)
SELECT network_id, target_device_id, interval_s, count(*) AS commands, avg(wait_s) AS mean_wait_s,
       median(wait_s) AS median_wait_s, max(wait_s) AS max_wait_s, max(depth) AS peak_depth,
       any_value(2000 / 24 * interval_s / (tx_ma * tx_s + 0.01 * (interval_s - tx_s - 0.1) + 12 * 0.1)) AS battery_days
FROM waits LEFT JOIN radios USING (network_id, target_device_id)
GROUP BY ALL
