"""The built-in signal catalog, held as data and turned into column expressions.

A signal has a name, a kind (``float`` or ``enum``), the wire names that carry it in
the logs (several wire names may feed one signal) and, for enums, its labels. Enum
codes are 1-based label positions; code 0 means the text is no label.

Custom signals (see :class:`CustomSignal`) bring their own convert and validate
functions of columns, so they are typed in the same pass as the catalog signals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT = "float"
ENUM = "enum"


@dataclass(frozen=True)
class Signal:
    name: str
    kind: str
    wire_names: tuple[str, ...]
    labels: tuple[str, ...] = ()


@dataclass(frozen=True)
class CustomSignal(Signal):
    """A user-defined signal.

    ``parse`` prepares the value text (for example trims or lower-cases it);
    ``convert`` maps the parsed text to the typed value (a double for kind ``float``,
    a long code for kind ``enum``); ``valid`` says, given the typed value, whether a
    row may become a sample;
    ``reason`` is the quarantine reason for rows that fail ``valid``. Each hook is
    optional: without ``convert`` the kind's own conversion applies, without
    ``valid`` every non-NULL value is accepted.
    """

    parse: Callable[[Column], Column] | None = field(default=None, compare=False)
    convert: Callable[[Column], Column] | None = field(default=None, compare=False)
    valid: Callable[[Column], Column] | None = field(default=None, compare=False)
    reason: str = "invalid_value"


def zero_based(code: Column) -> Column:
    """An enum code in the other numbering, where the first label is 0 and so is a text that is no label."""
    return F.greatest(code - 1, F.lit(0))


# The catalog's signals: name, kind, wire names, and enum labels in code order (code 1 first).
BUILT_IN_SIGNALS: tuple[Signal, ...] = (
    Signal("IgnitionRunStatus", ENUM, ("ignition_status",), ("off", "accessory", "run", "start")),
    Signal("EngineStatus", ENUM, ("engine_start",),
           ("off", "engine_start", "engine_run_CSER", "engine_running", "engine_disabled", "engine_start_cold_cat")),
    Signal("ChargerType", ENUM, ("charger_type",),
           ("EVSE_Not_Detected", "AC_Level1_120v", "AC_Level2_120v", "DC_Fast_Charging")),
    Signal("ChargeStatus", ENUM, ("charge_ready_status",),
           ("NotReady", "ChargeWait", "BatteryChargeReady", "Charging", "ChargeComplete", "Faulted")),
    Signal("ElectricRange", FLOAT, ("electric_range", "range_per_charge_available")),
    Signal("VehicleSpeed", FLOAT, ("vehicle_speed",)),
    Signal("FuelSinceRestart", FLOAT, ("fuel_consumed_since_restart",)),
    Signal("Odometer", FLOAT, ("odometer",)),
    Signal("Latitude", FLOAT, ("latitude",)),
    Signal("Longitude", FLOAT, ("longitude",)),
    Signal("FuelLevel", FLOAT, ("fuel_level",)),
    Signal("EngineSpeed", FLOAT, ("engine_speed",)),
    Signal("BatterySOC", FLOAT, ("battery_level",)),
)

IGNITION = "IgnitionRunStatus"
ENGINE = "EngineStatus"
CHARGER = "ChargerType"
CHARGE_STATUS = "ChargeStatus"
IGNITION_OFF = 1
IGNITION_RUN = 3


class Catalog:
    """A set of signals, with lookups usable inside Spark expressions."""

    def __init__(self, signals: Sequence[Signal] = BUILT_IN_SIGNALS):
        names = [s.name for s in signals]
        if len(set(names)) != len(names):
            raise ValueError("signal names must be unique")
        wires = [w for s in signals for w in s.wire_names]
        if len(set(wires)) != len(wires):
            raise ValueError("a wire name may feed only one signal")
        for s in signals:
            if s.kind not in (FLOAT, ENUM):
                raise ValueError(f"unknown kind {s.kind!r} for {s.name}")
            if s.kind == ENUM and not s.labels and not isinstance(s, CustomSignal):
                raise ValueError(f"enum signal {s.name} needs labels")
        self.signals = tuple(signals)
        self._by_name = {s.name: s for s in self.signals}

    def with_signal(self, signal: Signal) -> "Catalog":
        return Catalog(self.signals + (signal,))

    def __getitem__(self, name: str) -> Signal:
        return self._by_name[name]

    def names(self, kind: str | None = None) -> list[str]:
        return [s.name for s in self.signals if kind is None or s.kind == kind]

    def wire_names(self, kind: str | None = None) -> list[str]:
        return [w for s in self.signals if kind is None or s.kind == kind for w in s.wire_names]

    def custom(self) -> list[CustomSignal]:
        return [s for s in self.signals if isinstance(s, CustomSignal)]

    def select_signals(self, samples: DataFrame, names: Sequence[str]) -> DataFrame:
        """The samples of the named signals; the samples must have been typed with this catalog.

        Where the samples carry their wire name, it is tested too: unlike the signal, which
        is looked up, that test reaches the scan of the event store.
        """
        kept = samples.filter(F.col("signal").isin(list(names)))
        if "wire_name" in samples.columns and all(n in self._by_name for n in names):
            kept = kept.filter(F.col("wire_name").isin([w for n in names for w in self[n].wire_names]))
        return kept

    # Column expressions -------------------------------------------------------------

    def signal_of(self, wire: Column) -> Column:
        """Catalog signal name for a wire name, NULL when the catalog does not know it."""
        pairs = chain.from_iterable((F.lit(w), F.lit(s.name)) for s in self.signals for w in s.wire_names)
        return F.try_element_at(F.create_map(*pairs), wire)

    def kind_of(self, signal: Column) -> Column:
        pairs = chain.from_iterable((F.lit(s.name), F.lit(s.kind)) for s in self.signals)
        return F.try_element_at(F.create_map(*pairs), signal)

    def labels_of(self, signal: Column) -> Column:
        """The enum labels of a signal as an array, NULL for non-enum signals."""
        enums = [s for s in self.signals if s.kind == ENUM and s.labels]
        if not enums:
            return F.lit(None).cast(T.ArrayType(T.StringType()))
        pairs = chain.from_iterable((F.lit(s.name), F.array(*[F.lit(x) for x in s.labels])) for s in enums)
        return F.try_element_at(F.create_map(*pairs), signal)

    def encode(self, signal: Column, text: Column) -> Column:
        """Enum code: 1-based position of the exact text among the labels, 0 when it is none."""
        return F.array_position(self.labels_of(signal), text)

    def decode(self, signal: Column, code: Column) -> Column:
        """Label for an enum code; NULL for code 0 and for codes outside 1..n."""
        return F.get(self.labels_of(signal), (code - 1).cast("int"))

    # Tables --------------------------------------------------------------------------

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per (signal, wire name): the catalog as a table."""
        rows = [(s.name, s.kind, w, list(s.labels) if s.kind == ENUM else None)
                for s in self.signals for w in s.wire_names]
        schema = "signal string, kind string, wire_name string, labels array<string>"
        return spark.createDataFrame(rows, schema)

    def labels_frame(self, spark: SparkSession) -> DataFrame:
        """One row per (enum signal, label) with its code."""
        rows = [(s.name, lab, i + 1) for s in self.signals if s.kind == ENUM for i, lab in enumerate(s.labels)]
        return spark.createDataFrame(rows, "signal string, label string, code long")


CATALOG = Catalog()
