"""Reports on lift, campaigns, coupons, in-store promotions and sales."""
