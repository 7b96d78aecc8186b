"""Intermediate tables in shared storage, and connected components over them."""

from kartwheel.functions.graphs import components, saved

__all__ = ["components", "saved"]
