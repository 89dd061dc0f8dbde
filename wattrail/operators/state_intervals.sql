-- Ignition state intervals, for DuckDB, written with row numbers and self-joins:
-- distinct (time, code) points in order, a change where the code differs from the
-- previous point, and each change ending at the next change.
, ign_points AS (
  SELECT DISTINCT vehicle_id, event_time, value_code FROM typed_samples WHERE signal = 'IgnitionRunStatus'
),
ign_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, value_code) AS rn FROM ign_points
),
ign_changes AS (
  SELECT a.vehicle_id, a.event_time, a.value_code
  FROM ign_numbered a LEFT JOIN ign_numbered p ON p.vehicle_id = a.vehicle_id AND p.rn = a.rn - 1
  WHERE p.rn IS NULL OR p.value_code <> a.value_code
),
ign_changes_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, value_code) AS k FROM ign_changes
),
ignition_intervals AS (
  SELECT a.vehicle_id, a.value_code, a.event_time AS start_time, b.event_time AS end_time
  FROM ign_changes_numbered a LEFT JOIN ign_changes_numbered b ON b.vehicle_id = a.vehicle_id AND b.k = a.k + 1
)
