SELECT from_url, to_url, transitions, share FROM links
