"""Analytics on decoded events: balances, pools, activity, transfer graphs and classification."""
