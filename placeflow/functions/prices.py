"""Price parsing. Prices are stored as strings in menus and converted to integer cents for arithmetic."""

# A dollar sign, Unicode digits and, optionally, exactly two decimal places.
PRICE_PATTERN = r"\$\p{Nd}+(?:\.\p{Nd}{2})?"
# Price strings accepted as valid numeric amounts.
AMOUNT_PATTERN = r"^[0-9]{1,6}(?:\.[0-9]{1,2})?\z"
# An amount in any currency, or a bare number with two decimal places. Group 1 captures the number.
ANY_AMOUNT_PATTERN = r"(?:\p{Sc} ?|(?<![\p{Nd}.,])(?=\p{Nd}++\.\p{Nd}{2}(?!\p{Nd})))(\p{Nd}++(?:,\p{Nd}{3})*+(?:\.\p{Nd}++)?)"


def price_token(text: str) -> str:
    """Extract the first dollar amount, including the ``$``, or an empty string. ``$5.5`` yields ``$5``."""
    return f"regexp_extract({text}, r'{PRICE_PATTERN}', 0)"


def parse_cents(price: str) -> str:
    """Parse a price string into integer cents, or null if it does not match ``AMOUNT_PATTERN``."""
    return f"IF({price} RLIKE r'{AMOUNT_PATTERN}', CAST(rint(CAST({price} AS double) * 100) AS bigint), NULL)"


def cents_to_dollars(cents: str) -> str:
    """Convert cents to a decimal dollar amount."""
    return f"CAST({cents} * 0.01 AS decimal(8, 2))"


def may_contain_price(html: str) -> str:
    """Check whether the page contains a dollar sign, either literally or as an HTML entity."""
    return f"(contains({html}, '$') OR {html} RLIKE '&(?:#0*36|#[xX]0*24|dollar;)')"
