"""Intermediate tables in the cluster's shared folder."""

from shopstream.session import stored

__all__ = ["stored"]
