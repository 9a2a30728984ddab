"""Column expressions shared by the operators."""

from ratewise.functions.labels import normalise_client, normalise_label, trim_space
from ratewise.functions.parsing import render_double, split_fields, strict_double, strict_long

__all__ = [
     "normalise_client", "normalise_label",
    "render_double", "split_fields", "strict_double", "strict_long", "trim_space",
    
]
