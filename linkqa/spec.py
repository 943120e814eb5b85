"""Linkage specs: which comparison columns a job uses and what counts as a hit.

A spec names the job (name, version, methodology), the two sides, and an ordered
list of characteristics.  One characteristic may be the label: agreement on the
parcel number decides whether a pair is a true match.  The spec drives the
profile, the feature vector and the report, so column lists are written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Characteristic:
    name: str
    hit_score: float
    is_label: bool = False


@dataclass(frozen=True)
class LinkageSpec:
    name: str
    version: str
    methodology: str | None
    source_name: str
    target_name: str
    characteristics: tuple[Characteristic, ...]

    @property
    def label(self) -> Characteristic | None:
        return next((c for c in self.characteristics if c.is_label), None)

    @property
    def features(self) -> tuple[Characteristic, ...]:
        return tuple(c for c in self.characteristics if not c.is_label)

    @property
    def feature_names(self) -> list[str]:
        return [c.name for c in self.features]


# The deed match model: the parcel-number ratio is the label; address, buyer and
# seller ratios (distances, a hit is 0) and the two date flags (a hit is 1) are
# the features, in this order.
DEED_MATCH_MODEL = LinkageSpec(
    name="deed_match_model",
    version="1",
    methodology="RandomForest",
    source_name="B",
    target_name="A",
    characteristics=(
        Characteristic("apn_lev_ratio_score", 0.0, True),
        Characteristic("addr_lev_ratio_score", 0.0),
        Characteristic("buyer_lev_ratio_score", 0.0),
        Characteristic("seller_lev_ratio_score", 0.0),
        Characteristic("date_interval_match", 1.0),
        Characteristic("date_exact_match", 1.0),
    ),
)

RATIO_COLUMNS = (
    "apn_lev_ratio_score",
    "addr_lev_ratio_score",
    "buyer_lev_ratio_score",
    "seller_lev_ratio_score",
)
DATE_FLAG_COLUMNS = ("date_interval_match", "date_exact_match")


def load_spec(specs: DataFrame, spec_name: str) -> LinkageSpec:
    """Read one spec from a ``linkage_specs`` table.

    A spec is a handful of metadata rows, so it is fetched to the driver; this is
    configuration, never pair data.
    """
    rows = (
        specs.where(F.col("spec_name") == spec_name)
        .dropDuplicates(["spec_name", "characteristic"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no linkage spec named {spec_name!r}")
    first = rows[0]
    return LinkageSpec(
        name=first["spec_name"],
        version=first["version"],
        methodology=first["methodology"],
        source_name=first["source_name"],
        target_name=first["target_name"],
        characteristics=tuple(
            Characteristic(r["characteristic"], float(r["hit_score"]), bool(r["is_label"]))
            for r in rows
        ),
    )
