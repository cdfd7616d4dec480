"""DataFrame -> DataFrame operators over ticks, bars, posts, sentiment and the tick store."""
