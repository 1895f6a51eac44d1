"""Publish the book as documented, certified and tagged catalog assets."""
