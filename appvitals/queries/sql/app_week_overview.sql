SELECT event_date, events_feed + num_mssg AS events_app, dau_total, dau_ios, dau_drd,
    new_users, new_users_ads, new_users_org,
    dau_feed, likes_feed, views_feed, events_feed, ctr_feed, lpu_feed, posts_feed, dau_mssg, num_mssg, mpu_mssg
FROM (${all_trends}) WHERE event_date >= anchor - 7
