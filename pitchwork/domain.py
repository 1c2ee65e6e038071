"""Domain constants for the player rating data: populations, features, keys and rating bands."""

GOALKEEPER = "goalkeeper"
OUTFIELD = "outfield"
POPULATIONS = (GOALKEEPER, OUTFIELD)

TARGET = "overall"
TARGET_RANGE = (0, 100)
GROUP = "player_id"
RECORD_KEY = ("player_id", "game_version", "game_update")
SPLITS = ("train", "val", "test")

# The only categorical feature and its numeric encoding.
FOOT = "preferred_foot"
FOOT_CODES = {"Right": 1, "Left": 0}

# Skill columns, in player table schema order.
OUTFIELD_SKILLS = (
    "attacking_crossing",
    "attacking_finishing",
    "attacking_heading_accuracy",
    "attacking_short_passing",
    "attacking_volleys",
    "skill_dribbling",
    "skill_curve",
    "skill_fk_accuracy",
    "skill_long_passing",
    "skill_ball_control",
    "movement_acceleration",
    "movement_sprint_speed",
    "movement_agility",
    "movement_reactions",
    "movement_balance",
    "power_shot_power",
    "power_jumping",
    "power_stamina",
    "power_strength",
    "power_long_shots",
    "mentality_aggression",
    "mentality_interceptions",
    "mentality_positioning",
    "mentality_vision",
    "mentality_penalties",
    "mentality_composure",
    "defending_marking_awareness",
    "defending_standing_tackle",
    "defending_sliding_tackle",
)
GOALKEEPER_SKILLS = (
    "goalkeeping_diving",
    "goalkeeping_handling",
    "goalkeeping_kicking",
    "goalkeeping_positioning",
    "goalkeeping_reflexes",
)

# Model features per population. Saved models depend on this order.
SHARED_FEATURES = ("age", "height_cm", "weight_kg", FOOT, "weak_foot")
FEATURES = {
    GOALKEEPER: (
        *SHARED_FEATURES,
        *GOALKEEPER_SKILLS,
        "movement_reactions",
        "mentality_composure",
    ),
    OUTFIELD: (*SHARED_FEATURES, "skill_moves", *OUTFIELD_SKILLS),
}
NUMERIC_FEATURES = {
    population: tuple(name for name in names if name != FOOT)
    for population, names in FEATURES.items()
}
ALL_FEATURES = tuple(
    dict.fromkeys(name for names in FEATURES.values() for name in names)
)

# The only floating-point feature, and therefore the only one that can be infinite.
FRACTIONAL_FEATURE = "mentality_composure"

# Columns of a prediction file, in order.
PREDICTION_VALUES = ("actual_overall", "predicted_overall", "error", "absolute_error")
PREDICTION_COLUMNS = (GROUP, *PREDICTION_VALUES, "population")
PREDICTION_HEADER = ",".join(PREDICTION_COLUMNS)

# Bands of the actual rating. Upper bounds are inclusive; the last band is unbounded.
BAND_LABELS = ("<60", "60-69", "70-79", "80-89", "90+")
BAND_EDGES = (59.999, 69.999, 79.999, 89.999)

# Summaries of fewer rows than this are flagged as samples too small to generalise from.
SMALL_SAMPLE_THRESHOLD = 30

# Serialisation format identifiers.
MODEL_CLASS = "RatingNet"
CHECKPOINT_VERSION = 2
STATE_VERSION = 1
DOCUMENT_VERSION = 1
