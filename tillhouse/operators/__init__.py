"""DataFrame operators that cleanse the feeds, build the star schema and measure lift."""
