"""Column expressions: canonical text and the value rules of a mapping."""

from parity.functions.text import (
    bool_to_int,
    canonical,
    canonical_frame,
    clean_name,
    fingerprint,
    fold_name,
    html_escape,
    strip_prefix,
    ws_trim,
)

__all__ = [
    "bool_to_int", "canonical", "canonical_frame", "clean_name", "fingerprint",
    "fold_name", "html_escape", "strip_prefix", "ws_trim",
]
