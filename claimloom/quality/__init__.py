"""Clinical quality measures, medication adherence and care gaps."""
