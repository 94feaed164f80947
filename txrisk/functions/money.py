"""Monetary aggregates that are independent of row order.

Floating-point sums vary in their low-order bits with summation order. That is enough to move a
customer across a bin edge between runs, or to turn amounts that cancel out into a tiny divisor.
Each amount is therefore cast to its printed decimal value, with a scale of 12. Sums and sums of
squares are exact and are rounded once, so mathematically equal results compare equal.

Amounts of 1e15 or more, where a double no longer has cent precision, and totals of 1e25 or more
overflow these decimals. Affected groups fall back to floating point rather than failing the job.

``amount`` must not contain NaN. ``over`` takes a window clause such as ``OVER (PARTITION BY k)``.
"""

from txrisk.functions.literals import array, let, struct

_DECIMAL_SCALE = 12
_DECIMAL_TYPE = f"DECIMAL(27, {_DECIMAL_SCALE})"
# A square has up to 54 digits, so squares are summed as limbs (digits in base 1e9).
_LIMB_DIGITS = 9
_LIMB_BASE = 10**_LIMB_DIGITS
_NUM_LIMBS = 3


def _to_decimal(amount: str) -> str:
    return f"try_cast({amount} AS {_DECIMAL_TYPE})"


def _to_wide_decimal(integer_expr: str) -> str:
    return f"CAST({integer_expr} AS DECIMAL(38, 0))"


def _exact_sum(amount: str, over: str) -> str:
    no_overflow = f"count({_to_decimal(amount)}) {over} = count({amount}) {over}"
    return f"if({no_overflow}, try_sum({_to_decimal(amount)}) {over}, NULL)"


def _fractional_digits(value: str) -> str:
    """Return the 12 fractional digits of a value as an integer."""
    return f"bigint(({value} - bigint({value})) * {10**_DECIMAL_SCALE})"


def _split_into_limbs(value: str) -> list[str]:
    """Split a 27-digit decimal into three signed 9-digit limbs, least significant first."""
    integer_part = f"bigint({value})"
    fraction = _fractional_digits(value)
    middle_limb = f"({integer_part} % 1000000 * 1000 + {fraction} DIV {_LIMB_BASE})"
    return [
        f"({fraction} % {_LIMB_BASE})",
        middle_limb,
        f"({integer_part} DIV 1000000)",
    ]


def _square_limbs(limbs: list[str]) -> list[str]:
    """Return the five limbs of a number's square, before carry propagation."""
    return [
        " + ".join(
            f"{limbs[i]} * {limbs[k - i]}"
            for i in range(_NUM_LIMBS)
            if 0 <= k - i < _NUM_LIMBS
        )
        for k in range(2 * _NUM_LIMBS - 1)
    ]


def _divide_limbs(limbs: list[str], divisor: str) -> str:
    """Propagate carries, then apply long division. The quotient is a string of digits."""
    initial = struct(
        carry=_to_wide_decimal("0"), digits="CAST(array() AS ARRAY<DECIMAL(38, 0)>)"
    )
    carry = _to_wide_decimal(f"(place + below.carry - digit) * {1 / _LIMB_BASE:.9f}")
    merge = struct(
        carry=carry, digits=f"array_prepend(below.digits, {_to_wide_decimal('digit')})"
    )
    merge = let(merge, digit=f"pmod(place + below.carry, {_LIMB_BASE})")
    finish = "below -> array_prepend(below.digits, below.carry)"
    digits = (
        f"aggregate({array(limbs)}, {initial}, (below, place) -> {merge}, {finish})"
    )

    initial = struct(left_over=_to_wide_decimal("0"), text="''")
    quotient = f"concat(above.text, lpad(string(times), {_LIMB_DIGITS}, '0'))"
    merge = struct(
        left_over=_to_wide_decimal(f"part - times * ({divisor})"), text=quotient
    )
    merge = let(
        merge,
        part=f"above.left_over * {_LIMB_BASE} + digit",
        times=f"part DIV ({divisor})",
    )
    return f"aggregate({digits}, {initial}, (above, digit) -> {merge}).text"


def total(amount: str, over: str = "") -> str:
    """Return the signed sum, or 0 if there are no amounts."""
    return f"coalesce(double({_exact_sum(amount, over)}), sum({amount}) {over}, 0D)"


def _count(amount: str, over: str) -> str:
    return f"CAST(nullif(count({amount}) {over}, 0) AS DECIMAL(15, 0))"


def mean(amount: str, over: str = "") -> str:
    """Return the mean, or null if there are no amounts."""
    count = _count(amount, over)
    return f"coalesce(double({_exact_sum(amount, over)} / {count}), sum({amount}) {over} / {count})"


def sample_stddev(amount: str, over: str = "") -> str:
    """Return the sample standard deviation, or null for fewer than two amounts.

    For n amounts that sum to n * centre + rest, the sum of squared deviations from the mean is
    squares - n * centre^2 - 2 * centre * rest - rest^2 / n, where ``centre`` is the rounded mean,
    ``rest`` is the remainder and ``squares`` is the sum of squares.
    """
    square_sums = (
        f"sum({_to_wide_decimal(limb)}) {over}"
        for limb in _square_limbs(_split_into_limbs(_to_decimal(amount)))
    )
    mean_limbs = [f"limbs[{i}]" for i in range(_NUM_LIMBS)]
    numerator_limbs = [
        f"sums.squares[{i}] - sums.n * ({term})"
        for i, term in enumerate(_square_limbs(mean_limbs))
    ]
    for i, limb in enumerate(mean_limbs):
        numerator_limbs[i] += f" - rest * (2 * {limb})"
    numerator_limbs[0] += " - (rest * rest + sums.n - 1) DIV sums.n"
    variance = f"double(concat({_divide_limbs(numerator_limbs, 'sums.n - 1')}, 'E-{2 * _DECIMAL_SCALE}'))"
    fractional_total = "(sums.total - CAST(sums.n * bigint(centre) AS DECIMAL(25, 0)))"
    exact_stddev = let(
        f"sqrt({variance})",
        centre=f"CAST(sums.total / sums.n AS {_DECIMAL_TYPE})",
        limbs=array(_split_into_limbs("centre")),
        rest=_to_wide_decimal(
            f"{fractional_total} * {10**_DECIMAL_SCALE} - sums.n * {_fractional_digits('centre')}"
        ),
    )
    aggregates = struct(
        n=_count(amount, over),
        total=_exact_sum(amount, over),
        squares=array(square_sums),
    )
    exact_stddev = let(f"CASE WHEN sums.n > 1 THEN {exact_stddev} END", sums=aggregates)
    return f"coalesce({exact_stddev}, stddev_samp({amount}) {over})"
