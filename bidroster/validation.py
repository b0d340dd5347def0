"""Validation helpers that let jobs fail fast on invalid settings, before reading or writing any data."""


def require_non_blank(**settings: str | None) -> None:
    """Raise a ValueError listing every setting that is missing or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise ValueError(f"missing or blank settings: {', '.join(missing)}")


def require_integer(**settings: int) -> None:
    """Raise a ValueError listing every setting that is not an integer."""
    invalid = [
        name
        for name, value in settings.items()
        if isinstance(value, bool) or not isinstance(value, int)
    ]
    if invalid:
        raise ValueError(f"settings must be integers: {', '.join(invalid)}")


def require_positive(**settings: int) -> None:
    """Raise a ValueError listing every setting that is not a positive integer."""
    require_integer(**settings)
    invalid = [name for name, value in settings.items() if value <= 0]
    if invalid:
        raise ValueError(f"settings must be positive: {', '.join(invalid)}")
