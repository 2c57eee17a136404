"""Flight-delay plans composed from the generic operators."""
