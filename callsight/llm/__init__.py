"""Preparing training text: sharding, filtering, de-duplication, privacy,
tokenising and chat formatting for corpora far larger than one machine.

Nothing else in the package imports this subpackage.
"""
