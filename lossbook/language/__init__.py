"""Resolve natural-language input from business users to governed fields, terms and answers."""
