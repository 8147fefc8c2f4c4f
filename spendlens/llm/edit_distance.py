"""Edit distance up to a small threshold, as column expressions over code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.corpus import let

MAX_SUPPORTED_EDITS = 30


def parity_sketch(text: Column) -> Column:
    """64 bits that tell which characters occur an odd number of times. An edit flips two of them at most."""
    return F.aggregate(
        F.split(text, ""),
        _long_literal(0),
        lambda bits, char: bits.bitwiseXOR(_bit_mask(F.ascii(char) % 64)),
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Whether ``max_edits`` insertions, deletions and substitutions are enough to turn ``left`` into ``right``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")

    def compare(pair: Column) -> Column:
        characters = F.array(
            *(
                F.slice(F.split(pair[side], ""), 1, F.length(pair[side]))
                for side in (0, 1)
            )
        )
        return let(
            characters,
            lambda both: _banded_distance(both[0], both[1], max_edits) <= max_edits,
        )

    # Equal ends cost nothing, and reading both strings backwards does not change their distance.
    middles = let(
        _strip_prefix_and_reverse(left, right),
        lambda pair: _strip_prefix_and_reverse(pair[0], pair[1]),
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, let(middles, compare)
    ).otherwise(False)


def _banded_distance(pattern: Column, text: Column, band: int) -> Column:
    """The distance of two arrays if it is at most ``band``, else some larger number.

    This is Myers' bit-vector algorithm on the diagonals within ``band`` of the main one (Hyyrö, 2003). ``up`` and
    ``down`` mark where a column of the distance table rises and falls, and the score follows the final diagonal.
    """
    width = 2 * band + 1
    ones = _long_literal(2**width - 1)
    surplus = F.size(pattern) - F.size(text)

    def state(up: Column, down: Column, score: Column, column: Column) -> Column:
        return F.struct(
            up.alias("up"),
            down.alias("down"),
            score.alias("score"),
            column.alias("column"),
        )

    def advance(at: Column, level: Column) -> Column:
        gains = at.down.bitwiseOR(level.bitwiseOR(at.up).bitwiseXOR(ones))
        below = F.shiftright(level, 1)
        return state(
            level.bitwiseAND(at.up).bitwiseOR(below.bitwiseOR(gains).bitwiseXOR(ones)),
            below.bitwiseAND(gains),
            at.score + 1 - F.getbit(level, surplus + band),
            at.column + 1,
        )

    def step(at: Column, char: Column) -> Column:
        def level_diagonals(equal: Column) -> Column:
            carried = (equal.bitwiseAND(at.up) + at.up).bitwiseXOR(at.up)
            return carried.bitwiseOR(equal).bitwiseOR(at.down).bitwiseAND(ones)

        matches = [
            F.get(pattern, at.column + bit - band) == char for bit in range(width)
        ]
        equal = sum(
            F.when(match, _long_literal(2**bit)).otherwise(0)
            for bit, match in enumerate(matches)
        )
        following = let(let(equal, level_diagonals), lambda level: advance(at, level))
        return F.when(at.score > band, at).otherwise(following)

    start = state(
        _long_literal(2**width - 2**band),
        _long_literal(0),
        F.greatest(surplus, F.lit(0)),
        F.lit(0),
    )
    return F.aggregate(text, start, step).score


def _strip_prefix_and_reverse(left: Column, right: Column) -> Column:
    """Both strings reversed, without their longest common prefix, which is found by bisection."""

    def extend(found: Column, power: Column) -> Column:
        longer = found + _bit_mask(power).cast("int")
        return F.when(F.left(left, longer) == F.left(right, longer), longer).otherwise(
            found
        )

    def remainders(found: Column) -> Column:
        return F.array(
            *(F.reverse(F.substr(text, found + 1)) for text in (left, right))
        )

    shorter = F.least(F.length(left), F.length(right))
    return F.aggregate(
        F.sequence(F.log2(shorter + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        extend,
        remainders,
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _long_literal(1), position)
