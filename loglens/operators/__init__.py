"""DataFrame-to-DataFrame operators: counting and ranking, address and country
lookup, bot detection, log parsing, corpus statistics and sketches."""
