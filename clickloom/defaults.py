"""Names, class definitions and tuned constants shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

TRAIN = "train"
TEST = "test"
COHORTS = (TRAIN, TEST)

USER_KEY = ("cohort", "user_id")
AD_KEY = ("cohort", "creative_id")

# A domain is an ad column whose values can be used as the tokens of a click sequence.
DOMAINS = (
    "creative_id",
    "ad_id",
    "product_id",
    "product_category",
    "advertiser_id",
    "industry",
)
OPTIONAL_DOMAINS = ("product_id", "industry")
MODEL_DOMAINS = ("creative_id", "advertiser_id", "product_id")

# Null marker used in text files.
MISSING = "\\N"

# Thresholds derived from the train cohort: the 99th percentile of click_times, then the 99th, 80th
# and 10th percentiles of rows per user.
CLICK_CAP = 2
USER_CAP = 156
SEQUENCE_LENGTH = 46
AUGMENT_LENGTH_THRESHOLD = 11

# Every vocabulary starts with these entries: padding, sequence start and unknown token.
RESERVED_TOKENS = ("<Dummy>", "CLS", "UNK")
PAD_INDEX, CLS_INDEX, UNKNOWN_INDEX = range(len(RESERVED_TOKENS))

MIN_COUNT = 5
EMBEDDING_DIM = 64
SIDE_CATEGORIES = 15
SEED = 7

# Coarse age group for each age band, starting at band 1.
AGE_GROUPS = (0, 0, 1, 2, 3, 3, 4, 4, 4, 4)
N_AGE_GROUPS = max(AGE_GROUPS) + 1


@dataclass(frozen=True)
class Target:
    """A prediction target whose labels range from 1 to ``n_classes``."""

    name: str
    prior: tuple[float, ...]

    @property
    def n_classes(self) -> int:
        return len(self.prior)

    @property
    def export_column(self) -> str:
        return f"predicted_{self.name}"


# Class priors among labelled users, starting at class 1.
AGE = Target(
    "age",
    (0.0391, 0.1659, 0.2255, 0.1673, 0.1452, 0.113, 0.0741, 0.0355, 0.0216, 0.0128),
)
GENDER = Target("gender", (0.6696, 0.3304))
TARGETS = {target.name: target for target in (AGE, GENDER)}


@dataclass(frozen=True)
class ModelType:
    """Input specification for a family of sequence models: domains, side features and an optional leading CLS."""

    domains: tuple[str, ...]
    side_column: str | None = None
    side_width: int = 0
    with_cls: bool = False


MODEL_TYPES = {
    "rnn": ModelType(MODEL_DOMAINS[:1]),
    "rnn2": ModelType(MODEL_DOMAINS[:2]),
    "rnn3": ModelType(MODEL_DOMAINS),
    "rnn2cate": ModelType(MODEL_DOMAINS[:2], "category_flags", SIDE_CATEGORIES),
    "rnn2gender": ModelType(MODEL_DOMAINS[:2], "gender_flags", 1),
    "rnn2cross": ModelType(MODEL_DOMAINS[:2], "cross_flags", 2 * SIDE_CATEGORIES),
    "rnn2concat": ModelType(MODEL_DOMAINS[:2], "concat_flags", SIDE_CATEGORIES + 1),
    "txs": ModelType(MODEL_DOMAINS[:1], with_cls=True),
    "txs2": ModelType(MODEL_DOMAINS[:2], with_cls=True),
}


@dataclass(frozen=True)
class ModelId:
    """Identifies a model by kind, target and version, such as ``rnn2_age_0101``."""

    kind: str
    target: Target
    version: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.target.name}_{self.version}"
