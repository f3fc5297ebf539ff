"""Connection-record layout shared by every job.

A connection record is one flat row of 41 traffic features followed by the
``label`` and a ``score``.  The order is fixed: files and topic messages carry
the fields positionally, and positions 0..40 are also the slots of both
feature vectors built for ranking and for the models.
"""
from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 41 features in record order (slot order of every feature vector).
FEATURES: tuple[str, ...] = (
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate",
    "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)

# Features stored as text; every other feature is a double.
CATEGORICAL: tuple[str, ...] = ("protocol_type", "service", "flag")

# Wide-range features that are cut into quantile buckets for ranking only.
WIDE: tuple[str, ...] = ("duration", "src_bytes", "dst_bytes")

NUMERIC: tuple[str, ...] = tuple(c for c in FEATURES if c not in CATEGORICAL)

LABEL = "label"
SCORE = "score"

# All 43 fields of a record, in the order they appear in text.
RECORD_FIELDS: tuple[str, ...] = FEATURES + (LABEL, SCORE)

# Columns of a classified flow as the scoring job stores it.
CLASSIFIED_COLUMNS: tuple[str, ...] = (
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "label", "num_failed_logins", "logged_in", "num_compromised", "count",
    "predictedLabel", "timestamp",
)

# Attack names by family (the standard four-family taxonomy of the record set).
ATTACK_FAMILIES: dict[str, tuple[str, ...]] = {
    "dos": ("apache2", "back", "land", "neptune", "mailbomb", "pod",
            "processtable", "smurf", "teardrop", "udpstorm", "worm"),
    "probe": ("ipsweep", "mscan", "nmap", "portsweep", "saint", "satan"),
    "u2r": ("buffer_overflow", "loadmodule", "perl", "ps", "rootkit",
            "sqlattack", "xterm"),
    "r2l": ("ftp_write", "guess_passwd", "httptunnel", "imap", "multihop",
            "named", "phf", "sendmail", "snmpgetattack", "spy", "snmpguess",
            "warezclient", "warezmaster", "xlock", "xsnoop"),
}


def field_type(name: str) -> T.DataType:
    """Spark type of a record field."""
    return T.StringType() if name in CATEGORICAL or name == LABEL else T.DoubleType()


def record_schema() -> T.StructType:
    """The fixed 43-field record schema, every field nullable."""
    return T.StructType([T.StructField(n, field_type(n), True) for n in RECORD_FIELDS])


def record_ddl() -> str:
    return ", ".join(f"`{n}` {field_type(n).simpleString()}" for n in RECORD_FIELDS)


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a record table.

    The defaults describe the 41-feature connection record; another table can
    reuse every operator by passing its own spec.
    """

    features: tuple[str, ...] = FEATURES
    categorical: tuple[str, ...] = CATEGORICAL
    wide: tuple[str, ...] = WIDE
    label: str = LABEL
    extra: tuple[str, ...] = field(default=(SCORE,))

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.features if c not in self.categorical)

    def indexed(self, name: str) -> str:
        return f"{name}_Indexed"

    def bucketed(self, name: str) -> str:
        return f"{name}_Discretized"

    @property
    def selection_inputs(self) -> list[str]:
        """Vector inputs for ranking: buckets for wide columns, indices for categories."""
        out = []
        for c in self.features:
            if c in self.wide:
                out.append(self.bucketed(c))
            elif c in self.categorical:
                out.append(self.indexed(c))
            else:
                out.append(c)
        return out

    @property
    def model_inputs(self) -> list[str]:
        """Vector inputs for the models: indices for categories, raw values otherwise."""
        return [self.indexed(c) if c in self.categorical else c for c in self.features]


DEFAULT_SPEC = FeatureSpec()
