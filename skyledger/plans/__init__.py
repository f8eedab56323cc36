"""Pipeline stages (extract, publish, land, load and model) and table maintenance."""
