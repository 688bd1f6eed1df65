"""Exceptions for invalid job settings and constraint violations."""


class SettingError(ValueError):
    """A job setting has an invalid value."""


class MissingSettingError(SettingError):
    """A required setting is missing or blank."""


class ConstraintError(ValueError):
    """Rows violate a constraint of the target table; nothing was published."""


def require_setting(name: str, value: str | None) -> str:
    """Return `value`, or raise `MissingSettingError` naming the setting if it is missing or blank."""
    if value is None or not value.strip():
        raise MissingSettingError(f"The setting '{name}' is required but has no value.")
    return value
