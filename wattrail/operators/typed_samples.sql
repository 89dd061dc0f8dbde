-- Typed samples of the raw event store, for DuckDB: catalog wire names only, float text
-- that is a finite decimal number after trimming white space, enum text as a 1-based
-- label position (0 when it is no label).
WITH catalog(wire_name, signal, kind, labels) AS (
  VALUES
    ('ignition_status', 'IgnitionRunStatus', 'enum', ['off', 'accessory', 'run', 'start']),
    ('engine_start', 'EngineStatus', 'enum', ['off', 'engine_start', 'engine_run_CSER', 'engine_running', 'engine_disabled', 'engine_start_cold_cat']),
    ('charger_type', 'ChargerType', 'enum', ['EVSE_Not_Detected', 'AC_Level1_120v', 'AC_Level2_120v', 'DC_Fast_Charging']),
    ('charge_ready_status', 'ChargeStatus', 'enum', ['NotReady', 'ChargeWait', 'BatteryChargeReady', 'Charging', 'ChargeComplete', 'Faulted']),
    ('electric_range', 'ElectricRange', 'float', NULL),
    ('range_per_charge_available', 'ElectricRange', 'float', NULL),
    ('vehicle_speed', 'VehicleSpeed', 'float', NULL),
    ('fuel_consumed_since_restart', 'FuelSinceRestart', 'float', NULL),
    ('odometer', 'Odometer', 'float', NULL),
    ('latitude', 'Latitude', 'float', NULL),
    ('longitude', 'Longitude', 'float', NULL),
    ('fuel_level', 'FuelLevel', 'float', NULL),
    ('engine_speed', 'EngineSpeed', 'float', NULL),
    ('battery_level', 'BatterySOC', 'float', NULL)
),
trimmed AS (
  SELECT e.*, c.signal AS catalog_signal, c.kind, c.labels,
         regexp_replace(e.value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
  FROM signal_events e JOIN catalog c ON e.signal = c.wire_name
  WHERE e.value IS NOT NULL
),
typed_samples AS (
  SELECT vehicle_id, event_time::TIMESTAMPTZ AS event_time, catalog_signal AS signal, signal AS wire_name,
         CASE WHEN kind = 'float' THEN TRY_CAST(t AS DOUBLE) END AS value_num,
         CASE WHEN kind = 'enum' THEN coalesce(list_position(labels, value), 0)::BIGINT END AS value_code,
         source_file
  FROM trimmed
  WHERE kind = 'enum'
     OR (regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(t AS DOUBLE)))
)
