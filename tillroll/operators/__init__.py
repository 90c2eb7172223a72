"""Reusable DataFrame operators that are independent of the shop's table schemas."""
