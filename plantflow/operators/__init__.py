"""DataFrame operators: decode and classify messages, keep table keys unique,
join small lookups, and split units into sessions without skew."""
