"""Reusable table operations: FX filling and conversion, latest versions, delivery links."""
