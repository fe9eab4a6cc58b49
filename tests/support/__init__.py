"""Test helpers. The plain-Python reference models here share no code with the library."""
