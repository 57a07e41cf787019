"""Column-to-column helpers: text cleanup, prices, quality codes and times.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from arbiscope.functions.numbers import (
    PLAIN_DECIMAL,
    discount_label,
    fee_fraction,
    legacy_fee_fraction,
    parse_money,
    parse_plain_decimal,
    price_from_minor_units,
    price_markup,
    price_with_fee_and_fx,
    profit_percent,
    round2,
    round4,
    round_half_even_whole,
)
from arbiscope.functions.quality import (
    default_quality,
    default_url,
    quality_from_english,
    quality_from_russian,
)
from arbiscope.functions.text import (
    absolute_url,
    name_cut_at_paren,
    name_strip_parens,
    strip,
    strip_line_breaks,
    strip_wear_label,
)
from arbiscope.functions.timefmt import format_elapsed, format_timestamp
