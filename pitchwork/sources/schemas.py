"""Explicit schemas for inputs that are untyped (CSV) or whose schema cannot be inferred up front (streams)."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pitchwork.domain import (
    OUTFIELD_SKILLS,
    GOALKEEPER_SKILLS,
    PREDICTION_VALUES,
    TARGET,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

# Pitch positions; the player table holds a grade such as "61+2" for each.
POSITION_GRADES = "ls st rs lw lf cf rf rw lam cam ram lm lcm cm rcm rm lwb ldm cdm rdm rwb lb lcb cb rcb rb gk".split()


def _build_schema(**column_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


PLAYERS = _build_schema(
    player_id=_LONG,
    player_url=_TEXT,
    game_version=_INT,
    game_update=_INT,
    game_update_date=_TEXT,
    short_name=_TEXT,
    long_name=_TEXT,
    player_positions=_TEXT,
    overall=_INT,
    potential=_INT,
    value_eur=_DOUBLE,
    wage_eur=_DOUBLE,
    age=_INT,
    dob=_TEXT,
    height_cm=_INT,
    weight_kg=_INT,
    league_id=_LONG,
    league_name=_TEXT,
    league_level=_INT,
    club_team_id=_LONG,
    club_name=_TEXT,
    club_position=_TEXT,
    club_jersey_number=_INT,
    club_loaned_from=_TEXT,
    club_joined_date=_TEXT,
    club_contract_valid_until_year=_INT,
    nationality_id=_LONG,
    nationality_name=_TEXT,
    nation_team_id=_LONG,
    nation_position=_TEXT,
    nation_jersey_number=_INT,
    preferred_foot=_TEXT,
    weak_foot=_INT,
    skill_moves=_INT,
    international_reputation=_INT,
    work_rate=_TEXT,
    body_type=_TEXT,
    real_face=_TEXT,
    release_clause_eur=_DOUBLE,
    player_tags=_TEXT,
    player_traits=_TEXT,
    **dict.fromkeys(
        ("pace", "shooting", "passing", "dribbling", "defending", "physic"), _DOUBLE
    ),
    **(dict.fromkeys(OUTFIELD_SKILLS, _INT) | {"mentality_composure": _DOUBLE}),
    **dict.fromkeys(GOALKEEPER_SKILLS, _INT),
    goalkeeping_speed=_DOUBLE,
    **dict.fromkeys(POSITION_GRADES, _TEXT),
    player_face_url=_TEXT,
)

# Read the rating as a double so that fractional values reach the data quality checks instead of being parsed as null.
DELIVERED_PLAYERS = _build_schema(
    **({field.name: field.dataType for field in PLAYERS} | {TARGET: _DOUBLE})
)

PREDICTIONS = _build_schema(
    run_id=_LONG,
    player_id=_LONG,
    game_version=_INT,
    game_update=_INT,
    **dict.fromkeys(PREDICTION_VALUES, _DOUBLE),
    population=_TEXT,
    scored_at=_TIME,
)

EPOCH_LOGS = _build_schema(
    trial_id=_LONG,
    epoch=_INT,
    val_loss=_DOUBLE,
    val_mae=_DOUBLE,
    val_rmse=_DOUBLE,
    val_r2=_DOUBLE,
    logged_at=_TIME,
)
