"""Scale a warehouse to a target volume for load tests by cloning real rows into tagged, removable synthetic rows."""
