"""Out-of-fold scoring and iterative refitting, which keep a card's own label from biasing its score."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.columns import CARD_KEYS, CONSUMER, SEED
from spendlens.models.bins import choose_block_count
from spendlens.models.classifiers import Classifier, fit_logistic
from spendlens.models.preparation import MAX_TASK_ROWS, Preparation
from spendlens.models.splits import assign_card_folds
from spendlens.runtime import checkpoint, map_concurrently

NUM_FOLDS = 5
EXCLUSION_THRESHOLD = 0.9
MAX_REFITS = 10
# Up to this many rows, a scan is cheap enough for each fold to fit its own preprocessor.
SHARED_PREPROCESSING_ROWS = 100_000


def score_out_of_fold(
    df: DataFrame,
    fit: Callable[..., Classifier],
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    prepare: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold`` and ``score``, scoring each fold with a model that ``fit`` trains only on cards in the other folds.

    If ``fit`` accepts a ``preparation`` argument, list its features in ``prepare``. On large tables the preprocessors
    for all folds are then fitted in shared passes, each still using only the other folds.
    """
    folds_df, fit_fns = assign_card_folds(df, num_folds, seed), [fit] * num_folds
    if prepare and (num_rows := df.count()) > SHARED_PREPROCESSING_ROWS:
        # Profiles inherit a partition count sized for the payments, which is far too high for the passes that follow.
        folds_df = folds_df.coalesce(choose_block_count(df, num_rows, MAX_TASK_ROWS))
        fit_fns = [
            partial(fit, preparation=prep)
            for prep in Preparation.learn_out_of_fold(folds_df, num_folds, prepare)
        ]

    def score_fold(fold: int) -> DataFrame:
        return fit_fns[fold](folds_df.filter(F.col("fold") != fold)).score(
            folds_df.filter(F.col("fold") == fold)
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(df.sparkSession, score_fold, range(num_folds)),
    )


def refit_without_lookalikes(
    profiles: DataFrame,
    exclusion_threshold: float = EXCLUSION_THRESHOLD,
    max_refits: int = MAX_REFITS,
) -> DataFrame:
    """Refit the logistic model, excluding consumers that score as businesses, until none remain or ``max_refits``."""
    preprocessor = Preparation.learn(profiles)
    exclusion_round = F.col("set_aside_round")
    is_lookalike = (F.col("label") == CONSUMER) & (F.col("score") > exclusion_threshold)
    state = profiles.withColumns(
        {"set_aside_round": F.expr("int(NULL)"), "first_score": F.expr("double(NULL)")}
    )
    model = None
    for iteration in range(1, max_refits + 1):
        model = fit_logistic(
            state.filter(exclusion_round.isNull()),
            preparation=preprocessor,
            earlier=model,
        )
        scored = model.score(state)
        updates = {
            "set_aside_round": F.coalesce(
                exclusion_round, F.when(is_lookalike, iteration)
            ),
            "first_score": F.coalesce("first_score", "score"),
            "rounds": F.lit(iteration),
        }
        state = checkpoint(scored.withColumns(updates))
        if state.filter(exclusion_round == iteration).isEmpty():
            break
    return state.select(*CARD_KEYS, "set_aside_round", "rounds", "first_score", "score")
