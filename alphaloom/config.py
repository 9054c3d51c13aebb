"""Settings of the research chain and its two presets.

``CORRECTED`` is the chain as designed: flat factors score 0 instead of
voiding every score, an RSI with no losses is 100, unscored rows are not
held, holdings earn the next trading day's return and the NAV compounds.

``AS_CODED`` keeps a second, simpler behaviour for comparison:
same-day (look-ahead) returns, a NAV that is the running geometric mean of
growth rather than its product, and z-scores that are NULL whenever a
factor is flat — which, with a constant placeholder factor, makes every
composite score NULL and the selection fall back to symbol order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ResearchConfig:
    top_n: int = 30
    rsi_no_loss: float | None = 100.0   # RSI when the frame had gains and no loss
    flat: float | None = 0.0            # z-score of a value in a flat cross-section
    keep_unscored: bool = False         # may a NULL-scored row be held?
    rank_digits: int | None = 9         # score rounding before ranking
    signal_delay: int = 1               # 0: same-day return, 1: next trading day
    nav_method: str = "compound"        # "compound" or "geomean"

    def with_top_n(self, n: int) -> "ResearchConfig":
        return replace(self, top_n=n)


CORRECTED = ResearchConfig()

AS_CODED = ResearchConfig(
    rsi_no_loss=None,
    flat=None,
    keep_unscored=True,
    rank_digits=None,
    signal_delay=0,
    nav_method="geomean",
)
