"""User-facing exceptions with actionable error messages."""


class InputError(ValueError):
    """An input is missing, lacks a required column or fails validation."""


class WarehouseError(ConnectionError):
    """The SQL warehouse could not be reached or rejected a query."""
