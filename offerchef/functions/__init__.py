"""Native column functions."""

from offerchef.functions.text import (
    code_point_length,
    digest_reply,
    fill_template,
    python_string_literal,
    render_item_list,
    strip_leading_zeros,
)

__all__ = [
    "code_point_length",
    "digest_reply",
    "fill_template",
    "python_string_literal",
    "render_item_list",
    "strip_leading_zeros",
]
