"""Column expressions: accent stripping, UTC time parsing, identifiers, regions and rounding."""
