"""Domain jobs over the rulemaking tables, each a lazy DataFrame plan."""
