"""Generic DataFrame operators; they know nothing about travel surveys."""
