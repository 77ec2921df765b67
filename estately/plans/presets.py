"""The two listing kinds as parameter sets for one shared set of operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ListingPreset:
    """Everything that differs between apartments and land plots."""

    kind: str                      # label used in model requests and replies
    table: str                     # raw snapshot table
    history_table: str             # price history kept before the snapshots
    area_col: str                  # area column (m² or ares)
    unit_price_col: str            # unit-price column of cleaned rows
    unit_label: str                # unit named in model requests
    reply_area_field: str          # reply member carrying the documented area
    peer_group: tuple              # peer-group columns for outlier detection
    hard_low: float                # plausible unit-price range (bounds are normal)
    hard_high: float
    band_low: float                # final band (bounds are dropped)
    band_high: float
    band_exempt_purpose: str | None
    lat_range: tuple
    lon_range: tuple
    type_ids: tuple
    category: int
    documents: tuple
    region: int | None
    min_group_size: int = 8
    mad_k: float = 3.0
    max_calls: int = 100


# Search-feed parameters and thresholds of the two listing kinds: map box
# (latitude, longitude), searched type, category, document codes and region;
# plausible unit-price range for outliers and the final unit-price band.
APARTMENTS = ListingPreset(
    kind="apartment",
    table="apartment_listings",
    history_table="apartment_price_history",
    area_col="square",
    unit_price_col="sqm_price",
    unit_label="m2",
    reply_area_field="actual_square_m2",
    peer_group=("district", "rooms"),
    hard_low=100.0,
    hard_high=5000.0,
    band_low=300.0,
    band_high=2500.0,
    band_exempt_purpose=None,
    lat_range=(42.718768102606326, 42.90765713919232),
    lon_range=(74.36988830566408, 74.72694396972658),
    type_ids=(1,),
    category=1,
    documents=(4,),
    region=None,
)

PLOTS = ListingPreset(
    kind="land plot",
    table="plot_listings",
    history_table="plot_price_history",
    area_col="land_square",
    unit_price_col="are_price",
    unit_label="are",
    reply_area_field="actual_square_are",
    peer_group=("district", "purpose"),
    hard_low=50.0,
    hard_high=80000.0,
    band_low=3000.0,
    band_high=100000.0,
    band_exempt_purpose="sown",
    lat_range=(42.4, 43.3),
    lon_range=(73.4, 76.0),
    type_ids=(1,),
    category=5,
    documents=(1, 2, 6, 7, 8),
    region=1,
)
