"""Listing feed names and their record schema."""

FOR_SALE = "list-for-sale"
FOR_RENT = "list-for-rent"
SOLD = "list-sold"
FEEDS = (SOLD, FOR_RENT, FOR_SALE)

DATA_KEY = "properties"
DATE_FIELD = "last_update"
FINGERPRINT_FIELD = "fingerprint"
# A record's position in the daily search results. These can change even when the listing doesn't.
SEARCH_POSITION_FIELDS = ("page_no", "rank")

# The listing service's display flags and their types. Each is also a column of the properties table.
DISPLAY_FLAGS = """
    flip_the_market_enabled boolean, has_open_house boolean, has_specials boolean, is_apartmentlist boolean,
    is_co_broke_email boolean, is_co_broke_phone boolean, is_co_star boolean, is_contingent boolean,
    is_foreclosure boolean, is_mls_rental boolean, is_new_construction boolean, is_new_listing boolean,
    is_new_plan boolean, is_office_standard_listing boolean, is_pending boolean, is_recently_sold boolean,
    is_rental_community boolean, is_rental_unit boolean, is_short_sale boolean, is_showcase boolean,
    is_showcase_choice_enabled boolean, is_turbo boolean, lead_form_phone_required boolean,
    presentation_status string, price_change bigint, price_reduced boolean,
    show_contact_a_lender_in_lead_form boolean, show_veterans_united_in_lead_form boolean,
    suppress_map_pin boolean, suppress_phone_call_lead_event boolean
"""

# Field names and types match the listing service's payload, including the misspelled 'lising_status'.
LISTING_FIELDS = f"""
    address struct<
        city string, country string, county string, county_needed_for_uniq boolean, fips_code string,
        lat double, line string, lon double, neighborhood_name string,
        neighborhoods array<struct<city string, id string, level string, name string, state_code string>>,
        postal_code string, state string, state_code string, street string, street_number string,
        street_suffix string, time_zone string, unit string>,
    agents array<struct<
        advertiser_id string, id string, name string, photo struct<href string>, primary boolean>>,
    baths bigint, baths_full bigint, baths_half bigint, beds bigint,
    branding struct<
        listing_office struct<list_item struct<
            accent_color string, link string, name string, phone string, photo string,
            show_realtor_logo boolean, slogan string>>,
        state_license string>,
    broker struct<advertiser_id bigint, name string>,
    building_size struct<size bigint, units string>,
    client_display_flags struct<{DISPLAY_FLAGS}>,
    data_source_name string, garage string, is_new_construction boolean, last_update string,
    list_date string,
    lead_forms struct<
        cashback_enabled boolean, flip_the_market_enabled boolean,
        form struct<
            email struct<minimum_character_count bigint, required boolean>,
            message struct<minimum_character_count bigint, required boolean>,
            move_in_date struct<
                default_date string, maximum_days_from_today bigint, minimum_days_from_today bigint,
                required boolean>,
            name struct<minimum_character_count bigint, required boolean>,
            phone struct<maximum_character_count bigint, minimum_character_count bigint, required boolean>,
            show boolean>,
        form_type string, is_lcm_enabled boolean, lead_type string, local_phone string,
        local_phones struct<comm_console_mweb string>,
        show_agent boolean, show_broker boolean, show_builder boolean, show_contact_a_lender boolean,
        show_management boolean, show_provider boolean, show_text_leads boolean,
        show_veterans_united boolean, smarthome_enabled boolean>,
    list_tracking string, listing_id string,
    listing_provider_url struct<level string, type string, url string>,
    lising_status string,
    lot_size struct<size bigint, units string>,
    mls struct<abbreviation string, id string, name string, plan_id string, type string>,
    office struct<
        advertiser_id bigint, email string, href string, id string, name string,
        phones array<struct<number string, primary boolean, type string>>, photo struct<href string>>,
    page_no bigint, photo_count bigint,
    photos array<struct<
        description string, href string, tags array<struct<label string, probability double>>,
        title string, type string>>,
    price bigint, price_reduced_date string, products array<string>, prop_status string, prop_type string,
    prop_sub_type string, property_id string, rank bigint, raw struct<status string>, rdc_app_url string,
    rdc_web_url string, sold_history array<string>, source string, tax_history array<string>,
    thumbnail string, virtual_tour struct<href string>, year_built bigint
"""

LISTING_SCHEMA = f"{LISTING_FIELDS}, {FINGERPRINT_FIELD} bigint"
