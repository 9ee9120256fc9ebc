"""Normalization of customer email addresses and phone numbers."""

from string import ascii_lowercase, ascii_uppercase


def normalize_email(email: str) -> str:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return f"translate(trim({email}), '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_phone(phone: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({phone}, '[^0-9]+', '')"
