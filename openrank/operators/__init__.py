"""DataFrame -> DataFrame operators over campaigns, events, user state and scores."""
