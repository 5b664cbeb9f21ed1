"""Person-level plans: profiles, changes, identity resolution and referrals."""
