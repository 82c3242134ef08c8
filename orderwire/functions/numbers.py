"""Number parsing for documents and exact decimal arithmetic for prices."""

# Stricter than a cast, which also accepts "1e3", ".5" and tabs.
_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as decimal(18,6), returning null if it is not a plain decimal number or overflows."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS DECIMAL(18,6)), NULL)"


def format_two_decimals(number: str) -> str:
    """Format ``number`` with two decimal places, rounding half away from zero."""
    return f"CAST(CAST({number} AS DECIMAL(38,2)) AS STRING)"


def multiply_with_remainder(price: str, rate: str) -> tuple[str, str]:
    """Multiply decimal(30,10) by decimal(18,6), returning the product truncated to six places and the remainder.

    The exact product needs 48 digits, so Spark would round it to six decimal places. That hides the difference
    between 0.3333333333 * 3 and 1, and causes double rounding on formatting. The truncated product rounds to a
    smaller scale the same way as the exact product, and equals it if and only if the remainder is zero.
    """
    fraction = f"CAST({price} % 1 AS DECIMAL(10,10))"
    integer_part = f"CAST({price} - {fraction} AS DECIMAL(20,0))"
    remainder = f"({fraction} * {rate} % 0.000001)"
    return (
        f"({integer_part} * {rate} + CAST({fraction} * {rate} - {remainder} AS DECIMAL(18,6)))",
        remainder,
    )
