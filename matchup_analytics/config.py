"""Constants of the scoring rules and of the published models.

They are defaults only: every function that uses them takes them as a
parameter, so a different venue list, band layout or weight set needs no
code change.
"""

from __future__ import annotations

# Stadium ids treated as indoor venues by the scoring rules.
DOME_STADIUMS: tuple[str, ...] = (
    "ATL97", "ARI02", "HOU02", "IND02", "MIN02", "NO01",
    "DET02", "DAL02", "LAR30", "LAC30", "LV01",
)

# Weather defaults for indoor games with no reading.
DOME_TEMP = 70.0
DOME_WIND = 0.0

# Right-closed bands (lower, upper, label): a value v falls in a band when
# lower < v <= upper.  Values outside every band get no label.
TEMP_BANDS: tuple[tuple[float, float, str], ...] = (
    (-10.0, 32.0, "frigid"),
    (32.0, 50.0, "cold"),
    (50.0, 70.0, "mild"),
    (70.0, 85.0, "warm"),
    (85.0, 200.0, "hot"),
)
WIND_BANDS: tuple[tuple[float, float, str], ...] = (
    (-1.0, 3.0, "calm"),
    (3.0, 10.0, "breeze"),
    (10.0, 18.0, "windy"),
    (18.0, 100.0, "gusty"),
)

# The seven model inputs, in the order every report lists them.
MODEL_FEATURES: tuple[str, ...] = (
    "roll3_pd_diff", "roll5_pd_diff", "roll3_pf_diff", "roll3_pa_diff",
    "is_dome", "temp", "wind",
)

# Published margin (least-squares) model: coefficients and intercept.
PUBLISHED_MARGIN_WEIGHTS: dict[str, float] = {
    "roll3_pd_diff": 0.4519497182258093,
    "roll5_pd_diff": 0.018398438319158772,
    "roll3_pf_diff": 0.26564400079732997,
    "roll3_pa_diff": -0.18630571742847823,
    "is_dome": 2.6975032788412436,
    "temp": -0.03347773183162376,
    "wind": 0.0054969149523728085,
}
PUBLISHED_MARGIN_INTERCEPT = 2.933847908185405

# Published home-win logistic model: coefficients and intercept.
PUBLISHED_WIN_WEIGHTS: dict[str, float] = {
    "roll3_pd_diff": 0.08384020104783432,
    "roll5_pd_diff": 0.0187808399292095,
    "roll3_pf_diff": 0.05571133915972825,
    "roll3_pa_diff": -0.028128861888107478,
    "is_dome": 0.11378460096878887,
    "temp": -0.00542392401435422,
    "wind": 0.009167565390799765,
}
PUBLISHED_WIN_INTERCEPT = 0.38031279881721547

# Holdout layout: train on every season up to TRAIN_LAST_SEASON, validate on
# VALID_SEASON; later seasons are in neither split.
TRAIN_LAST_SEASON = 2023
VALID_SEASON = 2024
CALIBRATION_NOTE = "Trained on 2020-2023, validated on 2024."

# Slate scored by the weekly picks jobs unless told otherwise.
PICK_SEASON = 2024
PICK_WEEK = 10

# Inverse-regularisation strength of the win model (penalty = |w|^2 / (2C)).
WIN_MODEL_C = 1.0

# Machine epsilon of a double, the clip used by the log-loss metric.
LOG_LOSS_EPS = 2.220446049250313e-16

# Exact text of a regular-season and a postseason game type.
REGULAR_SEASON = "REG"
POSTSEASON = "POST"
