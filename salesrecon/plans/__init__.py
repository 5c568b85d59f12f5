"""Compositions of the operators into the month-end jobs, and the sinks that publish them."""
