"""Checks for queries with no SQL reference: `check_<query>` compares the result with a brute-force Python version."""

from tests.brute_force import enriched, estimates, fetched, loads, networks

CHECKS = {
    name.removeprefix("check_"): function
    for module in (enriched, estimates, fetched, loads, networks)
    for name, function in vars(module).items()
    if name.startswith("check_")
}
